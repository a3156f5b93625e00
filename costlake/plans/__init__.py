"""Jobs over a folder of billing tables, and the stateful jobs over a store.

Each public function of the table modules takes ``(spark, root)``, where
``root`` is a folder holding the tables named in ``costlake.sources.tables``,
and returns a DataFrame.
"""
