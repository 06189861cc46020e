SELECT dimension, member_key, label FROM lookup_members
