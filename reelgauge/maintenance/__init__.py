"""Keep stored tables up to date as new batches, corrections and catalogue changes arrive."""
