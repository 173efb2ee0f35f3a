"""DataFrame-to-DataFrame operators: repair, cleaning, portfolio views,
reports, profiling, approximate summaries and segmentation."""
