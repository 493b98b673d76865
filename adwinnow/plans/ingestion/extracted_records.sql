-- uses: typed_records, backfill_missing_days
SELECT * FROM typed_records SEMI JOIN backfill_missing_days USING (ingest_seq)
