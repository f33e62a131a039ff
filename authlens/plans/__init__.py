"""Named, parameterised query plans over a folder of tables.

Each plan function takes ``(spark, base_dir)`` plus keyword parameters, reads
the tables it needs from ``base_dir`` and returns the operator's lazy
DataFrame.  Rolling windows end at ``as_of``; by default that is
:data:`TABLES_AS_OF`, the moment the stored tables were cut.
"""

from datetime import datetime, timezone

# The moment the stored tables describe: rolling windows end here unless a
# plan is given its own as_of.
TABLES_AS_OF = datetime(2025, 3, 31, 0, 0, 0, tzinfo=timezone.utc)
