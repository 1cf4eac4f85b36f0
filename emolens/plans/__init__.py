"""End-to-end jobs over a data folder.  Each public function takes ``(spark, data_dir)`` and
returns a DataFrame; jobs that write tables take an optional :class:`TableStore`, and use a
fresh folder under the shared checkpoint root when none is given."""
