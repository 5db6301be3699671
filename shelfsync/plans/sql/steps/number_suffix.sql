-- uses: prefix_like
SELECT *, rtrim(control_number[8:], ' ') AS suffix FROM prefix_like
