"""End-to-end jobs that read train and test CSV inputs and write reports and predictions."""
