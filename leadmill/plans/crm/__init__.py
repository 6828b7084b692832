"""Jobs that sync leads to CRM contacts and lists, and read the CRM call log."""
