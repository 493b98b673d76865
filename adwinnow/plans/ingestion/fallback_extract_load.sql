-- uses: extracted_records
SELECT * EXCLUDE (ingest_seq) FROM extracted_records
