"""End-to-end jobs.  Each public function takes ``(spark, data_dir)``, reads the
raw tables it needs from ``data_dir`` and returns a DataFrame; jobs that must
leave a table behind write it under the session's shared checkpoint folder and
return what they wrote."""
