"""newsloom: newsgroup and mailbox archives as Spark jobs.

Raw mbox records, one-article-per-file spool trees and landed news-feed overview dumps are parsed,
cleaned, deduplicated per newsgroup and stored as five archive tables (headers, refs, bodies,
subjects, senders), with load progress, ingest-rate metrics and reports, in batch or streaming.
"""

__all__ = ["session"]
