"""Doctor notifications for serious alerts: policy, documents, logging and email delivery."""
