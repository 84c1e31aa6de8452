"""Row-level access control for shared multi-workspace tables on Spark."""
