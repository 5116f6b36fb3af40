"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and a ``*_job(spark,
tables_dir)`` function that applies it to the tables of a folder:

- ``toxicity``: toxicity scores from a sparse online logistic regression.
- ``exact_dedup``: equal texts by length, prefix hash and full hash.
- ``simhash``: near duplicates by SimHash and vantage-point trees.
- ``decontamination``: benchmark passages found in training texts.
- ``packing``: documents packed into fixed-length token sequences.
- ``resharding``: new shard sizes reached with the fewest moved bytes.
- ``hidden_markov``: text probabilities from a hidden Markov model.
- ``page_text``: main text of web pages without repeated boilerplate.
- ``token_store``: token ids in binary shards with keyed access.
- ``language``: language identification with hyperdimensional profiles.
- ``prefix_trie``: which conversations begin alike, and what sharing would save.
- ``personal_data``: addresses, card and phone numbers by patterns and a tagger.
- ``filter_audit``: what filters remove in every order.
"""
