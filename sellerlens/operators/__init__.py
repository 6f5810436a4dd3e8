"""DataFrame-to-DataFrame operators: cleaning, customers, clustering, inventory, audits, reports."""
