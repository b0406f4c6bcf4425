SELECT source_file, line_no, released AS release_date, stamp AS ingestion_timestamp,
    stamp::DATE AS ingestion_date,
    coalesce(trim(release_text), '') <> '' AND released IS NULL AS release_rejected,
    coalesce(trim(stamp_text), '') <> '' AND stamp IS NULL AS stamp_rejected
FROM incoming
