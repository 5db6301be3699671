-- uses: add_reasons
SELECT DISTINCT tenant_id, '' AS lsn, feed_number FROM add_reasons WHERE outcome = 'sent'
