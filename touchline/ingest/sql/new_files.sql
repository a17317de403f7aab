-- The expected files that have not landed and are on offer.
SELECT path FROM expected_files WHERE old_size_bytes IS NULL AND content IS NOT NULL
