-- uses: versions
SELECT * FROM versions
