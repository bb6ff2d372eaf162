"""wardstat: Spark jobs over monthly incident counts by area, category and period.

The package answers two recurring questions over a table of counts, each in two
flavours:

* rank areas by the total of one category from a given year on, either dropping
  areas without a matching row or keeping every area with 0;
* for each year, find the areas with the highest daily average, either keeping
  every area tied at the last place or cutting at exactly k.

Everything is a DataFrame transformation made of Spark built-ins, so Catalyst
prunes columns, pushes filters into the Parquet scan and aggregates partially
before every shuffle.

Sub-packages:

* ``functions``  column expressions (strict integer parsing, float text, labels)
* ``sources``    readers and writers for delivered lines and report files
* ``operators``  filters, aggregates, rankings and revision merges
* ``plans``      whole reports and jobs, and the catalogue of named queries
* ``streaming``  continuous ingest and continuously updated reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
