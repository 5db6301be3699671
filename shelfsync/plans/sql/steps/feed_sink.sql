-- uses: sync_restart
-- An undisturbed run leaves the same files as one that was restarted.
SELECT * FROM sync_restart
