"""Writers: replaced tables and single-file exports."""
