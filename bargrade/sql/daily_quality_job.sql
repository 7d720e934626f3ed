-- The nightly job returns the quality scorecard with the run stamp (2025-01-01 00:00 UTC by default).
SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS run_ts FROM {scorecard}
