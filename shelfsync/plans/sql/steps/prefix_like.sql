SELECT * FROM control_numbers WHERE control_number ILIKE '(ocolc)%'
