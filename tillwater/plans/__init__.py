"""Bronze-to-Silver and Silver-to-Gold jobs, and the daily pipeline that orchestrates them."""
