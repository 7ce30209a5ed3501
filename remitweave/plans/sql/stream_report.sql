SELECT * FROM reconcile_report
