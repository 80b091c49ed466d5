"""Generic DataFrame operators, independent of the CRM and ERP schemas. Columns and mappings are passed as arguments."""
