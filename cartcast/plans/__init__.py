"""Jobs that read the stored tables from one folder and run the operators end to end."""
