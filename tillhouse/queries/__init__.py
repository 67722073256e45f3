"""Ready-to-run jobs and reports, each a function of a session and a landing folder.

A query reads the landing folder and never changes it. One that writes does so in a new warehouse
inside the session's shared folder, which makes it a safe trial of the job it runs. To load a
standing warehouse, call the same job in :mod:`tillhouse.plans` or :mod:`tillhouse.streaming`.

Beside each module, one ending in ``_sql`` states the same results in plain SQL for DuckDB. The
tests hold the queries to it.
"""
