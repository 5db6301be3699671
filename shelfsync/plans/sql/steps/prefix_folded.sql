-- uses: prefix_like
SELECT * FROM prefix_like WHERE regexp_matches(control_number[8:], '[^ ]')
