"""The racing jobs: processed and presentation layers, pipelines and reports."""
