"""emolens: emoji, sentiment and co-occurrence analytics for social-media text on Apache Spark.

The package turns saved ranking pages and landed post/comment records into tables, chooses
the accounts and posts worth following, keeps the stored tables current through audited batch
and streaming loads, and analyses the text: emoji extraction, per-emoji sentiment, association
rules between emoji and usage/spam reports.  Every step is a DataFrame operator that runs on
executors; nothing is gathered on the driver except scalars and vocabulary-sized lookups.

Layout
------
functions/   Column-level building blocks (emoji and Han regexes, number parsing, slugs).
sources/     Table I/O, landed JSON record validation and HTML ranking-page extraction.
operators/   DataFrame -> DataFrame operators grouped by topic.
plans/       End-to-end jobs over a data folder, one function per named query.
streaming/   Structured Streaming versions of the refresh and running aggregates.
"""

__version__ = "0.1.0"
