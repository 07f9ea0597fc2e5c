"""Query plans: the datamart, its calendar, and analyses over the base tables.

- ``calendar``: the calendar dimension and bookings labelled with it
- ``datamart``: centre and geography dimensions, the two fact tables
- ``bookings``, ``centres``, ``allocations``, ``stock``, ``coverage``: analyses
- ``planning``: vial capacity, booking forecasts, dose transfers
- ``profile``: column profiles of the base tables
- ``feeds``: jobs over landed files (change tracking, audit, archive, loads)
- ``booking_patterns``: weeks that stand out, distinct centres of any period
- ``centre_sites``: nearest centres, merged records, history
- ``exports``: CSV export and read-back, a clean CSV for each landed file
- ``refresh``: a whole refresh in dependency order
- ``incremental``: the daily refresh that rebuilds only what new files change

Each module holds pure functions from DataFrames to a DataFrame, plus a
``run_<name>(spark, tables_dir)`` job that reads the stored tables first.
"""
