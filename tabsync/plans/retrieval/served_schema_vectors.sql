-- The schema index when the stand-in plays the served model, so that no call fails.
-- uses: schema_vectors
SELECT *, NULL::VARCHAR AS refusal FROM schema_vectors
