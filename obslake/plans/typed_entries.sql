-- Every observation entry as a typed row: all versions, repeats included.
-- uses: typed_members
SELECT * EXCLUDE (origin) FROM typed_members WHERE origin.entry_type <> 'NULL'
