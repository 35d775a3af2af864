"""Jobs: functions of a Spark session and a table folder that read the
tables, run the operators and return (or write) the result."""
