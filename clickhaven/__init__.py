"""clickhaven: a Spark-native warehouse for app behaviour logs and e-commerce orders.

The package turns raw app events into an enriched detail table (cleaning, identity
resolution, geography), cuts sessions and page visits for traffic reports, and turns
order change logs into current tables and sliding-window sales figures.  Every
operator is a plain DataFrame-to-DataFrame function; jobs that read the stored
tables live in :mod:`clickhaven.plans`, streaming jobs in :mod:`clickhaven.streaming`.
"""

__version__ = "0.4.0"
