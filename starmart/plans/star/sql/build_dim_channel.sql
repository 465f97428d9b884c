SELECT channel_key, channel AS channel_name, ifnull(kind, 'Unknown') AS channel_type
FROM channel_dim
LEFT JOIN (VALUES ('Online', 'Digital'), ('Store', 'Physical'), ('Partner', 'Indirect')) t(channel, kind) USING (channel)
