"""dosemart: a PySpark datamart for daily vaccination-booking feeds.

Landed CSV snapshots are decoded, sniffed, parsed and loaded into six typed
base tables; from those the package builds a calendar, centre and geography
dimensions, two fact tables and a set of booking, allocation, stock and
coverage analyses. Everything is expressed with Spark DataFrames so that the
work is planned by Catalyst and spread over the cluster.
"""

__version__ = "0.1.0"
