SELECT * FROM item_records
