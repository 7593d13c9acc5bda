"""Jobs: from a folder of tables to reports, log tables and generated logs."""
