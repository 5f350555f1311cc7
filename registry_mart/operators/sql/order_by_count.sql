-- uses: group_count
SELECT * FROM group_count ORDER BY count DESC, state NULLS LAST, county NULLS LAST LIMIT 20
