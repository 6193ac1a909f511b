-- Read back from JSON lines: the images unchanged.
SELECT * FROM imaging_results
