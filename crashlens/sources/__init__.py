"""Reading and writing the crash extracts: declared schemas, Parquet and CSV readers, the
CSV writer, and the shared working folder jobs write under."""
