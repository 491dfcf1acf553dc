"""Fast approximate queries with bounded error, using sketches and samples."""
