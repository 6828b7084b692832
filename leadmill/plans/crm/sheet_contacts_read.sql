SELECT * FROM sheet_records WHERE email <> ''
