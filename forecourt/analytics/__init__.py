"""Market analyses and models over price reports and station records, as DataFrame functions."""
