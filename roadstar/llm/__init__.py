"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface, and a function
taking ``(spark, location)`` that applies it to the tables at a location:

* ``token_counts``     tokens attributed to the sections of each document.
* ``quality_model``    a learned quality score per document.
* ``near_duplicates``  groups of documents whose SimHash fingerprints are close.
* ``mixing``           how often each document is taken to reach source weights.
* ``archives``         WARC archives: writing, normalising, reading by offset.
* ``quality_rules``    rule-based filtering in one projection.
* ``sharding``         balanced shards that keep equal texts together.
* ``language_model``   log-probabilities of texts under a log-bilinear model.
* ``personal_data``    spans of personal data found by voting labelers.
* ``decontamination``  passages of evaluation benchmarks found in documents.
* ``manifest``         a Merkle tree over all rows, with a proof for each.
* ``dialogues``        conversations repaired at least cost.
* ``neighbours``       nearest neighbours of vectors.
"""
