"""The desk's jobs as DataFrame -> DataFrame functions, grouped by domain."""
