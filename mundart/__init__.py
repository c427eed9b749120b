"""mundart: Spark jobs for time-aligned, annotated corpora of recorded speech.

The package turns relational corpus tables (tokens, timed speech events,
speakers, annotations and a tag hierarchy) into the published forms of the
corpus: TEI XML transcripts, a speaker file, a TEI feature system for the tag
hierarchy, and a token-per-line vertical file for concordancers. It also reads
those forms back, validates tags against the hierarchy and answers frequency
and concordance questions, always over the whole corpus at once.

Entry points:

* :class:`mundart.corpus.Corpus` bundles the tables and derives every
  intermediate DataFrame lazily.
* :mod:`mundart.plans.jobs` has one function per job, each taking a
  ``SparkSession`` and the folder that holds the corpus tables.
"""




