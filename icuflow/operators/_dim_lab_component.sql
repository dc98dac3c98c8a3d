SELECT sha256(CAST(itemid AS VARCHAR) || '|' || COALESCE(sofa_component, '')) AS lab_component_sk,
       itemid, sofa_component, MAX(valueuom) AS valueuom
FROM clean_sofa_labs
WHERE itemid IS NOT NULL
GROUP BY itemid, sofa_component
