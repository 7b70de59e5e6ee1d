"""Report jobs: retrieval, analytics, audit, packaged and window reports."""
