"""End-to-end jobs: cleaning, ETL, view publication, history store and
segmentation, plus one entry per job that runs it over a folder of tables."""
