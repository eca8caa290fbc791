"""Preparing text corpora for language-model training.

Each module holds one operator as a DataFrame-to-DataFrame function with its general interface, and
a ``*_job(spark, tables_dir)`` that applies it to a whole table. Nothing else in the library imports
this subpackage.

* ``html_extraction``  main text of web pages, by a recurrent block labeller
* ``vector_dedup``     near-duplicate embedding vectors, by random-hyperplane hashing
* ``warc_archive``     WARC archives: deterministic sharded writer and reader
* ``chat_format``      conversations rendered through a reversible training template
* ``source_mixing``    mixing sources to target weights by Sainte-Lague apportionment
* ``toxicity``         toxicity categories, by a chain of linear models
* ``context_tree``     language-model scores, by context-tree weighting
* ``packing``          token sequences packed in several context lengths
* ``exact_dedup``      exact duplicates, screened by static binary-fuse filters
* ``simhash_dedup``    near duplicates by SimHash, compared on vertical bit planes
* ``whitening``        embedding vectors whitened along their leading components, by spectrum slicing
* ``license_scan``     licence notices, by a suffix automaton of their words
* ``token_alignment``  tokens of two tokenizers aligned, by galloping over their ends
"""
