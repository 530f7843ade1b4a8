"""panelsift: choosing compatible primer sets for multiplex PCR panels on Spark.

The library treats a panel as a weighted conflict graph stored as an edge table:
primers are nodes, pairwise binding energies (dG, kcal/mol, lower is worse) are
edges.  Every step of the selection workflow -- ingesting uploads and energy
reports, the hard filter, randomised pruning trials, gap filling, repair,
constraint checks and exports -- is a plain ``DataFrame -> DataFrame`` function,
so one job handles many panels at once.

Subpackages:

* ``functions``  column expressions (primer names, hashes, nearest-neighbour energies)
* ``sources``    readers and writers for tables, CSV selections and FASTA files
* ``operators``  the DataFrame operators of the workflow
* ``plans``      ready-made queries over a folder of tables and the end-to-end job
* ``streaming``  Structured Streaming upserts of uploads and energy reports
"""

__version__ = "0.1.0"
