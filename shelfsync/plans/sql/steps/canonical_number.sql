-- uses: bib_numbers
SELECT bib_id, feed_number FROM bib_numbers
