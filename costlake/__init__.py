"""costlake: cloud cost analytics on Spark.

Loads cost-and-usage report files exactly once, keeps the compartment
(organisational folder) tree current, rolls charges up into a daily cost table
enriched with the tree, and audits the result.  Everything runs as Spark
DataFrame jobs; the subpackages are

* ``functions``  - column expressions (trimming, number and date parsing, byte caps)
* ``sources``    - readers for report files, listings, API pages and stored tables
* ``operators``  - pure DataFrame transformations, one per question asked of the data
* ``plans``      - jobs over a folder of tables and over a persistent store
* ``streaming``  - Structured Streaming versions of the load and the rollup
"""

__version__ = "0.1.0"
