"""Jobs that call the live portal, CRM and spreadsheet service from Spark tasks."""
