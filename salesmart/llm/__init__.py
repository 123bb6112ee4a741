"""Preparation of text corpora for training language models.

Each module holds one operator as a function of DataFrames, with the parameters
of a production run as defaults:

* ``source_mixing``    -- draw sources in proportion to target weights.
* ``token_counts``     -- token counts of whole texts.
* ``near_duplicates``  -- groups of texts that share most of their shingles.
* ``exact_duplicates`` -- groups of identical texts.
* ``quality_rules``    -- document rules and verdicts on whole hosts.
* ``license_scan``     -- documents and lines that are known licence texts.
* ``packing``          -- documents packed into fixed-length training sequences.
* ``personal_data``    -- spans of personal data.
* ``warc_archive``     -- web pages in dictionary-compressed WARC archives.
* ``site_boilerplate`` -- lines repeated over a site removed from its documents.

``queries`` applies each operator to its table.
"""
