"""Data quality: profiling of raw releases and validation of declared constraints."""
