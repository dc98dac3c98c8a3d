"""Reading raw tables, the layered table store and staged CSV lab files."""
