"""The named jobs.  Every public job takes ``(spark, data_dir)`` - the folder
holding the input tables - and returns a DataFrame; jobs that write files or
tables do so under the session's shared folder and return what they wrote,
read back.  ``*_SQL`` constants state the same results in SQL over the input
tables (registered as views under their names) and are used by the tests."""
