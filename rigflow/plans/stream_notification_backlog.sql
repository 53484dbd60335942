-- Streaming backlog ends equal to the batch backlog.
{notification_backlog_by_platform_stage}
