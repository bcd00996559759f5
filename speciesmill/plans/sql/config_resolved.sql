-- uses: settings
SELECT * FROM settings
