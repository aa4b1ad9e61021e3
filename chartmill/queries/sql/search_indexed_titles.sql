-- uses: search_titles
SELECT * FROM search_titles
