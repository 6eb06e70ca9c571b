"""Jobs and reports over a traffic data folder.

Each public function takes a session and the folder holding the landed tables and
returns the resulting DataFrame. Reports are lazy plans; jobs that must write (the
event log, archives, document folders) run their writes under the shared folder of
``spark.checkpoint.dir`` and return the written table.
"""
