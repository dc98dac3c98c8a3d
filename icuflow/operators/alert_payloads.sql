SELECT labevent_id, message, json_object('text', message)::VARCHAR AS payload
FROM (
  SELECT labevent_id,
         'Sepsis Alert: LABEVENT_ID=' || COALESCE(CAST(labevent_id AS VARCHAR), 'None')
         || ' | SUBJECT_ID=' || COALESCE(CAST(subject_id AS VARCHAR), 'None')
         || ' | SOFA_SCORE=' || COALESCE(CAST(sofa_score AS VARCHAR), 'None')
         || ' | COMPONENT=' || COALESCE(component, 'None')
         || ' | ADMISSION_TYPE=' || COALESCE(admission_type, 'None')
         || ' | ADMISSION_LOCATION=' || COALESCE(admission_location, 'None') AS message
  FROM latest_alerts
)
