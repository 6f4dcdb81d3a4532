TIMESTAMPTZ '2025-04-01 00:00:00+00'
