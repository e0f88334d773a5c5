"""DataFrame transformations. Publishing their results is left to ``tablesync.plans``."""
